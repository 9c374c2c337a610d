"""DataFrame operators for questionnaire data. Study-specific settings are passed as arguments."""
