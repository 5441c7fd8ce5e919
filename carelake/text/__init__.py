"""Text processing jobs for tables of web pages, documents and order notes."""
