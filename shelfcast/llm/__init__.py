"""Preparing text for language-model training: tokens, mixing, de-duplication, filtering, packing."""
