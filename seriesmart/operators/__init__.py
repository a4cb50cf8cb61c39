"""DataFrame-to-DataFrame operators keyed by series: merges, resampling, changes, lags,
correlations, marts, panels and quality checks."""
