"""Ingestion and analytics for blockchain preconfirmations on Apache Spark.

A *bidder* pays to get a transaction into a target block of the layer-1 (L1) chain, and a
*provider* (the ``committer``) commits to including it. The protocol's own chain logs every
commitment at three stages: *unopened* (sealed), *opened* (revealed with its bid) and
*processed* (honoured or slashed).
"""

__version__ = "0.1.0"
