"""Text corpus preprocessing for language model training.

    language            language identification
    quality             quality scoring for document filtering
    exact_copies        exact deduplication, ignoring whitespace differences
    near_copies         near-duplicate detection by word shingle overlap
    repeated_lines      detection of boilerplate lines shared by many documents
    repeated_passages   detection of long duplicated word sequences
    fingerprints        paragraph-level change detection between document versions
    token_counts        token counting, cached across runs
    mixing              per-document sampling for a weighted mixture of sources
    packing             packing documents into training sequences

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Unless documented otherwise:

- null text is treated as empty, and invalid UTF-8 bytes are decoded as U+FFFD;
- every input row produces a result, including duplicates and rows with a null ``doc_id``;
- extra columns are ignored by reports and passed through by filters, regardless of their names;
- empty input produces an empty result with the usual schema.

``queries`` provides predefined queries built on these operators. Nothing else in the library depends on this package.
"""
