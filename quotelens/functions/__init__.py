"""Column-level functions: order-book factors, text cleaning, JSON codecs and exchange calendar."""
