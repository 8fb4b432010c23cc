SELECT dataset, col, count, skew, kurtosis FROM $univariate_report
