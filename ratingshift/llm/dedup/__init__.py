"""Near-duplicate detection with SetSketch: LSH banding, maximum likelihood estimation and exact verification."""

from ratingshift.llm.dedup.groups import drop_near_duplicates, near_duplicate_groups
from ratingshift.llm.dedup.similarity import Similarity

__all__ = ["Similarity", "drop_near_duplicates", "near_duplicate_groups"]
