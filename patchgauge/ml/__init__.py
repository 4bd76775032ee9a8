"""Train and evaluate models that predict an account's compliance percentage from its features."""
