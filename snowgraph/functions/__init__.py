"""Column expressions shared by the jobs: keys, rounding and range numbers."""

from snowgraph.functions.keys import packed_id, surrogate_key, unpacked_id, uuid_text
from snowgraph.functions.numeric import round_half_up_ratio
from snowgraph.functions.ranges import range_number, yearly_bounds
from snowgraph.functions.scalars import day_add, list_pick, seeded_uniform, to_integer

__all__ = ["packed_id", "surrogate_key", "unpacked_id", "uuid_text", "round_half_up_ratio",
           "range_number", "yearly_bounds", "day_add", "list_pick", "seeded_uniform", "to_integer"]
