"""Tests for the corpus operators. Set ``TOKENIZER_DIR`` to the tokenizer file directory."""
