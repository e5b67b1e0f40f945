"""Column-level helpers and the fixed vocabularies shared by all operators."""
