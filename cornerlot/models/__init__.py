"""Models built on site features: success classification, rating regression, segmentation and similarity search."""
