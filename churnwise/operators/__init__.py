"""DataFrame operators: roles, profiles, drift, sampling, features, models and evaluation."""
