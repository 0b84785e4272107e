"""Text-corpus operators: filtering, deduplication, tokenising and mixing of training documents."""
