"""Count-based models: term discovery, word weights, classification, topics and word vectors."""
