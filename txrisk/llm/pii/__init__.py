"""PII detection and redaction using regex patterns, plus a character-level BiLSTM-CRF for non-standard formats."""

from txrisk.llm.pii.examples import labelled_examples
from txrisk.llm.pii.redaction import find_personal_data, redact_personal_data
from txrisk.llm.pii.tagger import Tagger

__all__ = ["Tagger", "find_personal_data", "labelled_examples", "redact_personal_data"]
