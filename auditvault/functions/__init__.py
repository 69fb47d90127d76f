"""Column-level building blocks: hash keys, time arithmetic, validation rules."""

from auditvault.functions.hashing import hash_key
from auditvault.functions.timing import days_between, seconds_between

__all__ = ["hash_key", "seconds_between", "days_between"]
