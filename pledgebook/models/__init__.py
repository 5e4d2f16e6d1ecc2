"""Models of historical commitments, with distributed training and scoring."""
