"""A content-aware variational autoencoder over multi-hot sessions (Kingma and Welling, 2014).

- ``network``, ``adam``: per-batch network and optimizer computations that run inside tasks.
- ``checkpoint``: weights stored as a table.
- ``model``, ``learner``: interfaces for inference and training.
- ``replicated``, ``sharded``, ``sharded_learner``: the two distributed layouts; ``loading`` selects one by model size.
- ``slot_blocks``, ``tiled_step``: the sharded layout's resident state and training-step tasks.
- ``batches``, ``training``: example batching and the epoch loop.
- ``journal``, ``resuming``, ``early_stopping``: saved training progress and resumable runs.
"""
