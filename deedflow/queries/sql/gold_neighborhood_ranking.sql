WITH named_sales AS ${located_sales}
FROM ${ranking_of_sales}
