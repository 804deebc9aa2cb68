"""Sales and inventory analytics for restaurant chains, built on Spark DataFrames.

The package turns three kinds of raw input into planning tables:

* grouped "sales by item" report exports, landed one line per row, become a
  categorised sales fact table (``larder.operators.reports``);
* stock counts and purchase lines become count intervals, consumption per
  period and a period report next to sales (``larder.operators.consumption``);
* a stocking policy turns the latest counts and open orders into one
  replenishment decision per policy item (``larder.operators.replenishment``).

Every operator is a ``DataFrame -> DataFrame`` function or a ``Column``
builder made of Spark's own functions, so the same code runs on one shop's
files or on a cluster.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
