"""Byte-level byte-pair encoding (BPE) using a finite-state transducer, with streaming decoding."""

from txrisk.llm.bpe.tokenizer import BpeTokenizer

__all__ = ["BpeTokenizer"]
