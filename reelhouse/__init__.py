"""reelhouse: Spark jobs for an online cinema and a house-price model.

Two domains share one library:

* house sales - parse raw listings, derive features, split, scale and encode them,
  fit a random forest and measure its error (``reelhouse.operators.listings``,
  ``reelhouse.ml.price_model``);
* an online cinema - load the interaction bus into storage, clean the stored history,
  compute product metrics, rankings and personal recommendations
  (``reelhouse.sources``, ``reelhouse.streaming``, ``reelhouse.operators``,
  ``reelhouse.ml``, ``reelhouse.plans``).

Every function takes and returns Spark DataFrames; rows stay on the executors.
"""

__version__ = "0.1.0"
