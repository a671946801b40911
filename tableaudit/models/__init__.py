"""Models trained on data from the store to refine or explain the findings of the static rules."""
