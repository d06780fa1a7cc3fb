"""Row-level expressions. Nothing in this package reads data or triggers a Spark job.

Most are built as Spark SQL strings. Each ``Column`` operator costs a dozen JVM calls, which adds up to seconds per job
for a parser or a model.
"""
