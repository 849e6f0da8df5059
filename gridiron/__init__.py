"""Play-by-play analytics on Spark.

Raw American-football play logs (comma-separated lines in two layouts) are
turned into a typed 31-column ``plays`` table: descriptions are classified,
players and kick outcomes are pulled out of the text, bad lines are set aside
with a reason, and each game's result is inferred from its last play.  A set of
reports then answers questions about third-down play selection, passing, field
goals under pressure, sources of points and salaries.

Every step is a DataFrame transformation built from Spark's own functions, so
Catalyst plans it and whole-stage code generation runs it.
"""

__all__ = ["schemas"]
