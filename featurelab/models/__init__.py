"""Model definitions: the eight model kinds and their parameters, training configs, and fitted models."""
