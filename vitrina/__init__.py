"""vitrina: retail analytics and product recommendation on Spark DataFrames.

From a customer register, an article catalogue and a sales log (one row per
unit sold), vitrina cleans and samples the data, holds out the latest weeks,
builds customer and article features, recommends k articles per customer by
generation popularity, user-based collaborative filtering and a hybrid of the
two, scores them with MAP, NDCG, precision and recall, and reports data
quality and sales analytics.
"""

__version__ = "0.3.0"
