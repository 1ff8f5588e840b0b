"""Transaction risk analytics on Spark: from a raw payment ledger to account risk scores."""

from txrisk.errors import ValidationError

__all__ = ["ValidationError"]
