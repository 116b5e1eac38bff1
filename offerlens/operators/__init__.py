"""DataFrame-in, DataFrame-out building blocks of the offer-yield model."""
