SELECT * EXCLUDE (skew, kurtosis) FROM $univariate_report
