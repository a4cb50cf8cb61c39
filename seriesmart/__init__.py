"""seriesmart: a Spark engine for macroeconomic time-series lakehouses.

It decodes raw JSON responses and landed records into typed daily, monthly and yearly
series, cleans and deduplicates them, resamples daily series to months, derives
month-over-month and year-over-year change, and joins series into feature marts with
lags and rolling correlations, stored as Bronze, Silver and Gold tables or CSV extracts.
Every operator is keyed by series, so one call handles one series or millions.
"""

__version__ = "0.1.0"
