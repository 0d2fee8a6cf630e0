"""DataFrame transformations and the table schemas they share.

A *point table* has a unique long `id` and finite double coordinates `x` and `y`.
A *box table* has a unique `box_id` and the bounds `min_x`, `min_y`, `max_x` and `max_y`.
A *neighbour table* has `user_id`, `rank`, `nearest_neighbor_id` and `distance`.
"""
