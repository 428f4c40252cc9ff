"""Rating models and utilities for tuning and evaluating them."""
