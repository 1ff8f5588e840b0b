"""Exact Jaccard similarity self-join on word shingles, using a token-group matrix (Li, Yu and Koudas 2021)."""

from txrisk.llm.jaccard.join import JaccardJoin, drop_near_duplicates
from txrisk.llm.jaccard.shingles import Similarity

__all__ = ["JaccardJoin", "Similarity", "drop_near_duplicates"]
