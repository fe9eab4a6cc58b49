from abiloom.cli import main

main()
