"""DataFrame-in, DataFrame-out operators that train, apply and inspect classifiers."""
