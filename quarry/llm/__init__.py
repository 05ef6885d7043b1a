"""Jobs that prepare web pages, documents, chats and vectors for training language models."""
