"""DataFrame operators: functions from DataFrames to DataFrames.

* ``joins``      - size-checked broadcast join of the feed to a dimension.
* ``sales``      - priced order lines and row filters on the feed and catalog.
* ``customers``  - top customers, per-customer breakdowns, profit, cohorts.
* ``categories`` - category reports, top products, distinct categories.
* ``trends``     - monthly, calendar, cumulative and year-over-year trends.
* ``profile``    - shapes, NULL counts, statistics, quantile sketches.
* ``quality``    - deduplication, quarantine of unusable rows, late arrivals.
* ``footprint``  - stored size of written tables.
* ``generate``   - reproducible synthetic customers, products and orders.
* ``reuse``      - checkpointing a result that several steps read.
"""
