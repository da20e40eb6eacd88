"""Revenue rolled up along the category tree, over tasks that follow the number of lines."""

from ledgerline.plans.cleaning import LINES_PER_TASK
from ledgerline.plans.hierarchy import category_rollup_revenue


def test_orders_count_once_for_each_ancestor_and_tasks_follow_the_lines(spark, capsys):
    fact = spark.createDataFrame(
        [("A-1", 1, 7, 1.25), ("A-1", 2, 7, 2.0), ("A-2", 1, 8, 4.0), (None, 2, 8, 8.0), (None, 1, 9, 16.0)],
        "order_id string, product_id long, customer_id long, revenue_usd double",
    ).selectExpr("*", "true as is_valid_sale")
    products = spark.createDataFrame([(1, "Chocolate"), (2, "Candy")], "product_id long, category_name string")
    tree = [("Sweets", "all"), ("Chocolate", "Sweets"), ("Candy", "Sweets")]
    categories = spark.createDataFrame(tree, "category_name string, parent_category string")
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions")) + 3
    out = category_rollup_revenue(spark, fact, products, categories, 2, tasks * LINES_PER_TASK)
    assert {tuple(row) for row in out.collect()} == {("Sweets", 2, 31.25), ("Chocolate", 2, 21.25), ("Candy", 1, 10.0)}
    out.explain()
    shuffles = [line for line in capsys.readouterr().out.splitlines() if "Exchange hashpartitioning(order_id" in line]
    assert shuffles and all(f", {tasks})" in line or f", {tasks}," in line for line in shuffles)
