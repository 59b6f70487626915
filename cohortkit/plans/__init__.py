"""Jobs and analyses assembled from the functions and operators."""
