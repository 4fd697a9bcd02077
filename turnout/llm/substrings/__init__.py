"""Find and remove passages that are near-duplicates of a passage in an earlier document."""

from turnout.llm.substrings.passages import find_repeated_passages, remove_passages
from turnout.llm.substrings.windows import Repeats

__all__ = ["Repeats", "find_repeated_passages", "remove_passages"]
