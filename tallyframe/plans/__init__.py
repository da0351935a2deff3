"""Credit-risk feature blocks and scoring workflows, composed from the operators."""
