"""Maximum inner product search: finding the highest-scoring corpus products for each query vector.

* ``sparse``: exact search over sparse vectors indexed by user or tag.
* ``orders``: approximate search over sparse vectors, with measured recall.
* ``dense``: exact search over factor vectors.
* ``shortlists``: approximate search over factor vectors, with measured recall.

Each returns lists (``id``, ``first_pos``, ``recs``) or their entries, omitting queries without a match. The work is
partitioned into tiles of bounded size (``tiles``). Each task computes one tile's matrix product and emits only the
entries selected for the lists.
"""
