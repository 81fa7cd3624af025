"""Online scoring: generating a user's recommendations in response to a new rating.

* ``scoring``: the scoring rule, and the ``Scorer`` that applies it to micro-batches, replays and backfills.
* ``timeline``: each user's point-in-time rating history as of each rating's arrival.
* ``similarities``: product neighbour lookups, from stored lists or factor vectors.
* ``ordinary``: the execution plan for nearly all users, which processes each user in a single task.
* ``busy``: the execution plan for the few high-volume users whose work must be distributed across many tasks.
"""
