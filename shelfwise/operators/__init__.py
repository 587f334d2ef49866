"""Relational building blocks reused by the analyses."""
from shelfwise.operators.topn import top_n, top_n_per_group
from shelfwise.operators.versions import latest_versions

__all__ = [
    "latest_versions", "top_n", "top_n_per_group",
    
]
