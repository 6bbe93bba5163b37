"""Reusable relational patterns built from DataFrame operators."""

from ledgerline.operators.ranking import top_k, top_with_ties
from ledgerline.operators.asof import first_on_or_after, last_before
from ledgerline.operators.dealing import deal_out, partitions_for

__all__ = ["top_k", "top_with_ties", "first_on_or_after", "last_before", "deal_out",
           "partitions_for"]
