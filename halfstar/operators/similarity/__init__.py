"""Item and user nearest neighbours by cosine similarity, and the predictions and recommendations based on them."""
