"""Pretrained models that Spark applies to the blocks, and models trained on those blocks."""
