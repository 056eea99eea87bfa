"""DataFrame to DataFrame building blocks shared by the analyses."""

from civitas.operators.chains import chain_groups, linked_groups
from civitas.operators.columns import (
    drop_columns,
    drop_missing,
    index_to_first_overall,
    keep_matching,
    map_columns,
    order_categories,
    rename_columns,
    select_columns,
)
from civitas.operators.dedupe import distinct_rows, latest_per_key, one_row_per_key
from civitas.operators.joins import attach_single_row, join_null_safe
from civitas.operators.neighbours import nearest_peers
from civitas.operators.outlines import containing_outlines
from civitas.operators.ranking import (
    group_medians,
    order_positions,
    number_rows,
    sequence,
    top_n_with_ties,
)
from civitas.operators.reshape import pivot_wide, unpivot_long, unpivot_pairs

__all__ = [
    "attach_single_row", "chain_groups", "containing_outlines", "distinct_rows", "drop_columns",
    "drop_missing", "group_medians", "index_to_first_overall", "join_null_safe", "keep_matching", "latest_per_key",
    "linked_groups", "map_columns", "nearest_peers", "number_rows", "one_row_per_key", "order_categories", "order_positions", "pivot_wide",
    "rename_columns", "select_columns", "sequence",
    "top_n_with_ties", "unpivot_long", "unpivot_pairs",
]
