"""Preparation of text, page, chat and vector tables for language-model training."""
