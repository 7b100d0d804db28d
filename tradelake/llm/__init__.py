"""Operators for preparing language-model training data: documents, vectors and chats."""
