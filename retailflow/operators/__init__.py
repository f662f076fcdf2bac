"""Reusable DataFrame steps: ranking, group values, arg-min, sorted groups."""

from .grouping import lowest_per_group, split_join, with_group_values
from .positions import numbered
from .ranking import ranked, top_k, top_n_per_group

__all__ = [
    "lowest_per_group", "numbered", "ranked", "split_join", "top_k", "top_n_per_group", "with_group_values",
]
