SELECT mark AS warehouse_mark FROM warehouse_mark
