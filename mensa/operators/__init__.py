"""DataFrame -> DataFrame building blocks of the card-payment analytics."""
