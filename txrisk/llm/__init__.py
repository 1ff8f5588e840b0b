"""Text corpus preparation for language model training: filtering, deduplication, redaction, mixing and encoding.

The operators share three conventions. Null text is treated as empty. Invalid UTF-8 bytes are decoded as U+FFFD.
Output columns overwrite input columns of the same name, and all other columns pass through.
"""
