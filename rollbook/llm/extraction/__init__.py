"""Main text extraction for web pages, using a conditional random field over the DOM tree."""
