"""Near-duplicate detection with SimHash fingerprints and deletion-variant signatures."""

from salesnest.llm.simhash.dedup import drop_near_duplicates, near_duplicate_groups
from salesnest.llm.simhash.fingerprints import with_fingerprint

__all__ = ["drop_near_duplicates", "near_duplicate_groups", "with_fingerprint"]
