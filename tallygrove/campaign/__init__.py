"""DataFrame API for predicting which customers will subscribe in a bank's telemarketing campaign."""
