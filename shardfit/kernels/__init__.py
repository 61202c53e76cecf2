"""NumPy kernels for model fitting: per-block aggregates and updates of model-sized solver state."""
