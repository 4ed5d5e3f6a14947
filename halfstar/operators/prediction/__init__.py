"""The mean-based predictors and the normalized-deviation baseline: fitting, scoring, saving and refreshing."""
