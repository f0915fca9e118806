"""History that the silver layer does not retain, reconstructed from raw records."""
