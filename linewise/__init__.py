"""linewise: line-oriented text analytics on Spark.

Two families of jobs live here:

* chat analytics: raw IRC chat lines become sliding-window leaderboards
  (top and "rising" emoticons, most active authors per followed channel),
  with lookup lists extracted from fetched JSON documents and per-key state
  that can be seeded and resumed, in batch and as Structured Streaming jobs;
* fragment concatenation: records that were split across the numbered
  files ``a``, ``b`` and ``c`` of a set are glued back together by line
  position and written out in line order.

Everything is expressed with the DataFrame API so Catalyst plans the work.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
