"""Learned models: user and item biases, latent factors, and the recommendations and segments derived from them."""
