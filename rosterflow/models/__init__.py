"""Models trained on the sign-up data and then applied to the full dataset."""
