"""Link analysis and fraud risk propagation across clients, cards and terminals."""
