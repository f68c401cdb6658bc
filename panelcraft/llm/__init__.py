"""Training-corpus preparation: filtering, de-duplication, mixing, packing, search and scoring of documents."""
