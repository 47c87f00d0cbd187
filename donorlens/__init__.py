"""donorlens: Spark jobs that turn raw political-contribution records and
population estimates into clean annual tables, quality checks and reports.

Subpackages:

* ``functions``  column expressions that clean and parse raw text fields
* ``operators``  generic DataFrame operators (grouped sums, latest-per-group,
  ratios, ranks, profiles, checks)
* ``sources``    zip-archive and delimited-text scans, exports, table and JDBC
  reloads
* ``plans``      the domain jobs: the two annual tables, reports, analytics,
  audits and refreshes
* ``streaming``  incremental versions of the annual table and feed monitors
"""

__version__ = "0.1.0"
