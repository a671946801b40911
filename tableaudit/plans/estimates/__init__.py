"""Jobs that compute estimates using sketches, sampling or machine learning."""
