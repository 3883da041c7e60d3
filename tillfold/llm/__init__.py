"""Text corpus preparation for language-model training: scoring, filtering, deduplication, tokenization and search.

Nothing else in the library imports this package. All operators treat null text as an empty string, replace invalid
UTF-8 bytes with U+FFFD, process texts without truncation, and pass unrelated columns through unchanged, regardless
of their names. Empty input produces an empty result.

Tasks process batches of about 4 MB of text but never split a document: a longer one is loaded whole and needs 20 to
100 times its size in memory. Unless the session already configures an Arrow batch size, the first operator sets it
to 8 MB for the rest of the session.
"""
